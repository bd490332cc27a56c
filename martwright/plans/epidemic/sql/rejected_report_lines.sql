SELECT file_name, line_no, line, outcome FROM ${line_outcomes} WHERE outcome NOT IN ('header', 'loaded')
