"""The model build, the reports over it, the key checks and the jobs that run them."""
