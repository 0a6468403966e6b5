-- uses: clean_panel
SELECT * FROM clean_panel WHERE att_type1 >= 500 AND type1_4hr_pct IS NOT NULL
