-- uses: typed_returns
SELECT row_id, total_attendances, total_over4hr, total_emerg_adm FROM typed_returns
