"""DataFrame-to-DataFrame jobs over landed lines, page views and report history."""
