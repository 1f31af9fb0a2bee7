"""DataFrame operators: record layouts, landing-zone records, reports, ledgers and message logs."""
