${typed_lines}
