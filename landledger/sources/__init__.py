"""Input sources: the table bundle, run-tree listings and raw CSV readers."""
