"""Operations for preparing text corpora as language-model training data.

Each module holds one operation over a table of documents: exact, near and passage-level
duplicate removal, sharding, language identification, benchmark decontamination, language-model
scoring, token counting, subword encoding, license scanning, URL filtering, ranked search and the
tree of shared conversation openings. ``queries`` applies them to a folder of tables with the
parameters used in production.
"""
