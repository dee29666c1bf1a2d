"""DataFrame -> DataFrame building blocks of the surveillance jobs."""
