WITH RECURSIVE calls AS (
    SELECT DISTINCT cdberco, embarcacao FROM typed_berthings
    WHERE cdberco IS NOT NULL AND embarcacao IS NOT NULL
), linked (cdberco, other) AS (
    SELECT cdberco, cdberco FROM calls
    UNION
    SELECT l.cdberco, b.cdberco
    FROM linked l JOIN calls a ON a.cdberco = other JOIN calls b ON b.embarcacao = a.embarcacao
), members AS (
    SELECT cdberco, min(other) AS network FROM linked GROUP BY cdberco
), networks AS (
    SELECT network, count(DISTINCT cdberco) AS berths, count(DISTINCT embarcacao) AS vessels
    FROM members JOIN calls USING (cdberco)
    GROUP BY network
)
SELECT cdberco, network, berths, vessels FROM members JOIN networks USING (network)
