"""Sources: tables in a folder, landing-zone text files, JDBC ledgers and the message log."""
