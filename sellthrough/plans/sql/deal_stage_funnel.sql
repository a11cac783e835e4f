WITH mx AS (SELECT owner_id, max(coalesce(probability, 0.0)) AS pmax FROM opps GROUP BY owner_id),
n0 AS (
  SELECT o.owner_id, regexp_replace(coalesce(o.account, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS account, regexp_replace(coalesce(o.contact, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS contact, regexp_replace(coalesce(o.lead_source, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lead_source, regexp_replace(coalesce(o.stage, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stage,
         CAST(coalesce(o.deal_size, 0) AS DECIMAL(18,4)) AS deal_size,
         least(greatest(CASE WHEN mx.pmax > 1 THEN coalesce(o.probability, 0.0) / 100 ELSE coalesce(o.probability, 0.0) END, 0.0), 1.0) AS probability,
         o.expected_close, regexp_replace(coalesce(o.pain_point, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS pain_point, regexp_replace(coalesce(o.decision_maker, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS decision_maker, regexp_replace(coalesce(o.next_step, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS next_step, regexp_replace(coalesce(o.risk, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS risk, regexp_replace(coalesce(o.status_update, ''), '^[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS status_update
  FROM opps o JOIN mx ON o.owner_id = mx.owner_id),
norm AS (
  SELECT *, CAST(deal_size AS DOUBLE) * probability AS weighted_amount FROM n0
  WHERE NOT (account = '' AND contact = '' AND lead_source = '' AND stage = '' AND pain_point = '' AND decision_maker = '' AND next_step = '' AND risk = '' AND status_update = '' AND deal_size = 0 AND probability = 0 AND expected_close IS NULL))
SELECT owner_id, stage,
       CAST(list_position(['contact', 'technical', 'trial', 'quote', 'negotiation', 'contract', 'won', 'lost'], stage) AS INTEGER) AS stage_order,
       sum(deal_size) AS amount, count(*) AS deal_count
FROM norm GROUP BY owner_id, stage HAVING sum(deal_size) > 0
ORDER BY owner_id, stage_order NULLS LAST, stage
