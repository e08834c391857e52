"""Table and report definitions, expressed as DataFrame transformations."""
