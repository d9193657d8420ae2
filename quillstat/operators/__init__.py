"""DataFrame -> DataFrame operators.  Column names are parameters where the
operator is generic; study-specific wiring lives in ``quillstat.plans``."""
