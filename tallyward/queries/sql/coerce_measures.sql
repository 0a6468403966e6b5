-- uses: typed_returns
SELECT row_id, COLUMNS('^(att|over4hr|wait|emerg)_') FROM typed_returns
