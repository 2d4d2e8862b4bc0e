"""DataFrame-to-DataFrame operators. They take lookup tables as arguments and publish no outputs."""
