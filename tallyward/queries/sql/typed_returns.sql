-- uses: typed_lines
SELECT * FROM typed_lines WHERE origin = 'return'
