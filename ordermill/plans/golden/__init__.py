"""Jobs that build, refresh and explain the golden table."""
