"""Small test corpora. All texts here are synthetic."""

import random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from termatlas.llm.tables import SCHEMAS
from tests.support import create_df

SYLLABLES = {
    "aa": "ka lo mi ru te na so vi".split(),
    "bb": "schu berg ung keit zwö ach ein pfl".split(),
    "cc": "ле ни ко ва то ри му да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "two words",
    "12 345 ... !!!",
    "  leading and   inner and trailing  ",
    "line one\nline two\r\n\n line three \n",
    "École ÉCOLE naïve Ⅻ ﬁne ½ e\u0301 İstanbul",
    "no\u00a0break\u2003space \u3000 \u0085 wide\u00a0 \u2003\n end",
    "日本語のテキスト 한국어 텍스트 😀 𝒳 \U0010ffff",
    "mark▁inside ▁ ▁▁ and▁ after",
    "nul\0byte \0 \x0b\x0c \x1c \x7f",
    "<s> special </s> <unk> <0x41> a<|endoftext|> <|endoftext|>  b",
    "it's they're I'LL 'm ' s",
    " " * 700,
    "a" * 3000,
]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMN_NAMES = (
    "score lang_pred fingerprint component_id document node leader root bucket kept spans prefix "
    "start length offset rank ids word words row count n_tokens n_words quality limits digest"
).split()


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).rstrip()


def table(spark, name, rows):
    return create_df(spark, rows, StructType.fromDDL(SCHEMAS[name])).repartition(3)


def create_documents_df(spark, texts, doc_ids=None, lang="aa", source="web"):
    """Create a documents DataFrame from `texts`, with IDs from 0 unless `doc_ids` is given."""
    id_text_pairs = zip(doc_ids or range(len(texts)), texts)
    rows = [
        (doc_id, text, lang, source, len(text or "")) for doc_id, text in id_text_pairs
    ]
    return table(spark, "documents", rows)


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("other") for name in [*CLASHING_COLUMN_NAMES, "dotted.name"]}
    )
