-- uses: national_headline, entity_vs_national
SELECT mean_4hr AS national_4hr, 95::DOUBLE AS target, (SELECT mean_4hr FROM entity_vs_national) AS focus_4hr
FROM national_headline
