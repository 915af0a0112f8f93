"""DataFrame-to-DataFrame transformations. None of them takes an output path."""
