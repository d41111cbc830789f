"""Jobs that route, flatten, profile and audit the change feed."""
