SELECT Id, 'train' AS split, COLUMNS(* EXCLUDE (Id)) - L0_S0_D1 FROM date_train
UNION ALL
SELECT Id, 'test' AS split, COLUMNS(* EXCLUDE (Id)) - L0_S0_D1 FROM date_test
