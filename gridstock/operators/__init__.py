"""DataFrame -> DataFrame building blocks of the capacity pipeline."""
