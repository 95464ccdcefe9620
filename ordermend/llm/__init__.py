"""Corpus preparation for language-model training: secrets, personal data, duplicates, quality,
scoring, archives, benchmark leaks, shards and tokens, each as a Spark job over whole tables."""
