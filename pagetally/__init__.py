"""pagetally: page-view count dumps to typed tables, totals and published reports on Spark."""
