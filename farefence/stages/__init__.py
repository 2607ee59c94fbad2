"""The pricing stages as DataFrame transformations: ingest, features, peers, flags, urgency."""
