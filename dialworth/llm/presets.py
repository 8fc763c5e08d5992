"""Corpus preparation settings, passed to the operators as arguments."""

# File names of public vocabularies in the tokenizer directory.
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "word_bpe_49k.json"

END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
N_SHARDS = 16

# Weights assigned to sources round-robin, and the maximum number of copies per document.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
