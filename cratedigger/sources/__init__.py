"""Reading and writing the service's tables: keyed snapshots, the XML dump, message feeds."""
