"""Regular expressions for parsing CSV text.

A quote opens a quoted field only at the start of the field, and an unclosed quote extends to the end of the input.
None of the patterns backtrack.
"""

QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+[^,\r\n]*+"
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
COMPLETE_RECORDS_PATTERN = rf"\A(?:[\r\n]*+{RECORD_PATTERN}[\r\n])*+"
VALID_QUOTING_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|[^,"]*+)(?:,|\z))*+\z'
