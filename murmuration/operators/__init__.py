"""DataFrame operators of the feed, word, sentiment and entity jobs."""
