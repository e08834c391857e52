"""SQL models for the data lake: staging views over bronze, and mart tables built on those views."""
