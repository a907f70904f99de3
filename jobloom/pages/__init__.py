"""Extract links, page statuses and postings from tables of fetched HTML pages."""
