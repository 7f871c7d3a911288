"""Preparing text corpora for language-model training: quality and toxicity scores, removal of
repeated lines and near-duplicate documents, token counts, sampled segmentations, language-model
scores, near-duplicate embeddings and packing into fixed windows."""
