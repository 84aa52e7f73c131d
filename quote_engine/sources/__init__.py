"""Sources and sinks: tables, tick CSV files, change tables and topics."""
