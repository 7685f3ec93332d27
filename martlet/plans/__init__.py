"""Jobs that write: marts, current state from a change feed, reports, alert runs."""
