-- uses: customer_features
SELECT customer_id, if(h % 5 = 4, 'test', 'train') AS split, if(h % 5 = 4, NULL, h % 3) AS fold
FROM (SELECT customer_id, ('0x' || md5(customer_id)[1:4])::INTEGER AS h FROM customer_features)
