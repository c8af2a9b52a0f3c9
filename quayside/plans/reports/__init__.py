"""Reports built on the berthing and cargo fact tables."""
