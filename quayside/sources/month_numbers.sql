SELECT mes, CAST(coalesce(
    list_position(string_split('jan fev mar abr mai jun jul ago set out nov dez', ' '), lower(mes)),
    CASE WHEN regexp_full_match(mes, '0?[1-9]|1[0-2]') THEN TRY_CAST(mes AS INTEGER) END
) AS INTEGER) AS month_no
FROM (SELECT DISTINCT mes FROM atracacao)
