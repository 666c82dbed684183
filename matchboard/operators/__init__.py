"""DataFrame-to-DataFrame jobs over the cleaned match log."""
