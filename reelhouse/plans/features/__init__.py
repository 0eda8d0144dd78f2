"""Movie text features: terms, vocabularies, TF-IDF weights and related reports."""
