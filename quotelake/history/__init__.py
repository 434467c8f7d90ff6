"""Upload history: the contents of each file's successive uploads and the changes between them."""
