-- uses: clean_panel
SELECT * FROM clean_panel WHERE org_code = 'RTF'
