"""Language identification with unigram subword models, marginalized over all segmentations."""
