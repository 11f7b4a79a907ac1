"""Training-data operators over a table of documents, and the corpus pipeline built from them."""
