"""Six built-in hunts, each mapped to a MITRE ATT&CK technique, and support for custom hunts."""
