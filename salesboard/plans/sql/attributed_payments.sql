-- Every payment joined to every roster row with the seller's phone.
SELECT p.payment_id, s.code, s.name, s.title, s.channel, s.manager, s.director, s.started_at,
       CAST(p.paid_at AS DATE) AS paid_date, p.product, p.provider, p.amount,
       upper(p.sales_channel) AS sales_channel, p.insurance_type
FROM payments p
JOIN staff s ON s.phone = p.seller_phone
