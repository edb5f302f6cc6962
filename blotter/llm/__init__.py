"""Preparing text for language-model training: near-duplicate joins, language and
quality classifiers, fingerprints, decontamination, packing, license scans, line
deduplication, chat formatting and HTML extraction."""
