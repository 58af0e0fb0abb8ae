"""The daily job (stages, stage counts, range runs, resume, replace) and the reports over its stored tables."""
