"""DataFrame -> DataFrame analyses. None of them collects data or starts a job by itself, except
the breadth-first searches in ``graph``, which run one job per level."""
