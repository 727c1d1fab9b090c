"""Reports on transaction traffic and turnover."""
