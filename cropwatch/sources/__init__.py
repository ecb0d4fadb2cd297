"""Table schemas, typed readers and writers of the job inputs and stores."""
