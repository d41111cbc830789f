headers AS (FROM ekko), items AS (FROM ekpo), lines AS (FROM eket),
shipping AS (FROM ekpv), history AS (FROM ekbe)
