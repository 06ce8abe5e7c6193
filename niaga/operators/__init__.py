"""DataFrame-to-DataFrame building blocks that the jobs compose: mapping, cleaning, checking, merging, ranking."""
