"""Ready-made jobs: each loads the tables from a data folder and composes operators."""
