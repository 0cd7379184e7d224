"""DataFrame -> DataFrame building blocks of the detector."""
