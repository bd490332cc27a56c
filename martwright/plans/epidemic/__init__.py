"""Stage daily epidemic reports, build the case mart, and report on both."""
