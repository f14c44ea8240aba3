"""DataFrame -> DataFrame building blocks of the load and report jobs."""
