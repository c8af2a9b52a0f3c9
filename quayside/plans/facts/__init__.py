"""Build, maintain and export the berthing and cargo fact tables."""
