SELECT id, bonusPointsEarned, bonusPointsEarnedReason, createDate, dateScanned, finishedDate, modifyDate,
       pointsAwardedDate, pointsEarned, purchaseDate, purchasedItemCount, rewardsReceiptStatus,
       rewardsReceiptItemList, totalSpent, userId
FROM bronze_receipts
