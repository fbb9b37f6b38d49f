"""End-to-end jobs. Each takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``), runs one analysis and returns its result as a DataFrame. Jobs
that publish tables or reports write them under a fresh folder of the output root (see
:mod:`starling.session`) and return a reader of what they wrote."""
