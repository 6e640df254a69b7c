"""Exchange-rate data models, implemented as DataFrame-to-DataFrame transformations."""
