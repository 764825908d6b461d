"""Jobs that read, merge and write stored tables, with an audit trail."""
