WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
terms(term, weight) AS (
    SELECT unnest(['camgirls', 'casino', 'cialis', 'hentai', 'keygen', 'porn', 'porno', 'viagra', 'warez', 'xxx']), 1.0
    UNION ALL
    SELECT unnest(['adult', 'ads', 'bet', 'bets', 'betting', 'cheap', 'escort', 'free', 'jackpot',
                   'nude', 'payday', 'pills', 'poker', 'replica', 'sex', 'slots', 'spam', 'track']), 0.5
    UNION ALL
    SELECT unnest(['bonus', 'buy', 'cash', 'click', 'crack', 'dating', 'hot', 'loans', 'promo', 'win']), 0.375
),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           (SELECT sum(weight) FROM terms WHERE term IN regexp_extract_all(lower(url_decode(url)), '\pL+')) AS weight
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, if(weight >= 1, 'block', 'allow')) AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
