-- uses: cases.logged, evaluated.cases, predicted.cases, patient_metrics
SELECT patient_id, gtpa1, gtpa, ddr, ddp, spearman FROM patient_metrics
