"""Transform message payloads into validated reports, stage documents, typed records and tracks."""
