select source, line_no, line_text, reject_reason from (${csv_records}) where reject_reason is not null
