"""Reading and writing: raw inputs, CSV, JSON-array extracts, files and topics."""
