"""Word and phrase counting for `word_clouds.compute_phrase_frequencies`, within a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termatlas.functions.arrays import factorize_keys


def draw_clouds(
    words: pa.Table, by: list[str], max_words: int, min_score: float
) -> pa.Table:
    """Compute word cloud entries for complete slices, given one row per usable word per term."""
    words = words.sort_by("_place").combine_chunks().to_batches()[0]
    position, word_index, count = (
        words[name].to_numpy() for name in ("_place", "_nth", "count")
    )
    cloud_ids = factorize_keys(words["_lot"], *(words[name] for name in by))
    stem_ids = factorize_keys(cloud_ids, words["_stem"])

    left = np.flatnonzero((np.diff(position) == 1) & (word_index[1:] > 0))
    bigram_ids = factorize_keys(stem_ids[left], stem_ids[left + 1])
    stem_count = _sum_by_group(stem_ids, count)
    total = _sum_by_group(cloud_ids, count)
    bigram_count = _sum_by_group(bigram_ids, count[left])
    score = _collocation_score(
        bigram_count, stem_count[left], stem_count[left + 1], total[left]
    )
    left, bigram_ids = left[score > min_score], bigram_ids[score > min_score]
    standalone_count = count.copy()
    standalone_count[left] = standalone_count[left + 1] = 0

    def append_phrases(texts: pa.Array) -> pa.Array:
        separator = pa.scalar(" ", texts.type)
        phrases = pc.binary_join_element_wise(
            texts.take(left), texts.take(left + 1), separator
        )
        return pa.concat_arrays([texts, phrases])

    # The arrays below have one row per word occurrence, followed by one per phrase occurrence.
    row = np.append(np.arange(len(words)), left)
    entry_ids = np.append(stem_ids, len(words) + bigram_ids)
    display = append_phrases(words["display"])
    word = append_phrases(words["word"])
    frequency = _sum_by_group(
        entry_ids, np.append(standalone_count, count[left])
    ).astype(np.int64)
    canonical_rows = _select_canonical_spellings(entry_ids, display, count[row])
    entries = pa.table(
        {
            "cloud": cloud_ids[row],
            "row": row,
            "word": word,
            "display": display,
            "count": frequency,
        }
    )
    top = _top_weighted_entries(
        entries.take(canonical_rows[frequency[canonical_rows] > 0]), max_words
    )
    output = top.drop_columns(["cloud", "row"])
    slice_columns = (words[name].take(top["row"].to_numpy()) for name in by)
    return pa.table([*slice_columns, *output.columns], [*by, *output.column_names])


def _sum_by_group(group_ids: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, count)[group_ids]


def _collocation_score(
    n_both: np.ndarray, n_first: np.ndarray, n_second: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio of each bigram's 2x2 contingency table.

    The score is NaN unless the two words are positively associated.
    """

    def n_log_n(*counts: np.ndarray) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    n_neither = total - n_first - n_second + n_both
    cells = n_log_n(n_both, n_first - n_both, n_second - n_both, n_neither)
    margins = n_log_n(n_first, total - n_first, n_second, total - n_second)
    positively_associated = n_both / n_first > n_second / total
    return np.where(
        positively_associated, 2 * (cells - margins + n_log_n(total)), np.nan
    )


def _select_canonical_spellings(
    entry_ids: np.ndarray, display: pa.Array, count: np.ndarray
) -> np.ndarray:
    """Pick one row per entry, preferring the singular, then the most frequent capitalisation."""
    spelling_ids = factorize_keys(entry_ids, display)
    rows = np.unique(spelling_ids, return_index=True)[1]
    texts = display.take(rows)
    keys = [
        entry_ids[rows],
        pc.utf8_length(texts),
        -np.bincount(spelling_ids, count),
        texts,
    ]
    names = ["entry", "length", "rarity", "text"]
    order = pc.sort_indices(
        pa.table(keys, names), [(name, "ascending") for name in names]
    )
    rows = rows[order.to_numpy()]
    return rows[np.diff(entry_ids[rows], prepend=-1) != 0]


def _top_weighted_entries(entries: pa.Table, limit: int) -> pa.Table:
    order = [("cloud", "ascending"), ("count", "descending"), ("word", "ascending")]
    ranked = entries.sort_by(order)
    cloud_ids = ranked["cloud"].to_numpy()
    count = ranked["count"].to_numpy()
    cloud_start = np.searchsorted(cloud_ids, cloud_ids)
    weighted = ranked.append_column("weight", pa.array(count / count[cloud_start]))
    return weighted.filter(np.arange(len(ranked)) - cloud_start < limit)
