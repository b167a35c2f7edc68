"""DataFrame-to-DataFrame transformations that do not read source paths or write final outputs."""
